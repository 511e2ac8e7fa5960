"""Build the two network inputs in the schema that the graph operators expect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from castlake.functions.text import id_to_string
from castlake.operators.ranking import top_k
from castlake.operators.snapshots import as_of
from castlake.plans.views import get_comic_counts, get_current_casts
from castlake.sources.scratch import materialize


def build_cast_graph(events: DataFrame) -> DataFrame:
    """Materialize the current casts for reuse, as edges from event (`group`) to member (`item`)."""
    return materialize(get_current_casts(events).toDF("group", "item"))


def get_most_published_characters(characters: DataFrame, k: int) -> DataFrame:
    """Return the top `k` characters by comic count in the latest snapshot, as `id` and its string form `item`."""
    return top_k(get_comic_counts(as_of(characters)), k, [desc("comics"), "id"]).select(
        "id", id_to_string("id").alias("item")
    )
