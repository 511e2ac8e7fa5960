WITH {{gold}}
SELECT
    uploaded_at,
    character_name,
    sum(if(event_year < 1970, distinct_events, 0))::BIGINT AS before_1970,
    sum(if(event_year // 10 = 197, distinct_events, 0))::BIGINT AS d1970,
    sum(if(event_year // 10 = 198, distinct_events, 0))::BIGINT AS d1980,
    sum(if(event_year // 10 = 199, distinct_events, 0))::BIGINT AS d1990,
    sum(if(event_year // 10 = 200, distinct_events, 0))::BIGINT AS d2000,
    sum(if(event_year // 10 = 201, distinct_events, 0))::BIGINT AS d2010,
    sum(if(event_year // 10 = 202, distinct_events, 0))::BIGINT AS d2020,
    sum(if(event_year >= 2030, distinct_events, 0))::BIGINT AS from_2030
FROM q3
GROUP BY ALL
