"""Analysis of the co-appearance graph, in which characters are linked by shared current events."""
