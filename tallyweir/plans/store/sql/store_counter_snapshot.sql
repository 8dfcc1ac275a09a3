SELECT store_name, app_id, event_type,
       count(*) FILTER (fire_no <= firings) AS published,
       count(*) FILTER (fire_no > firings) AS pending,
       firings
FROM ${arrival_stretches}
GROUP BY ALL
