SELECT day_part, day_part_as_coded, count(*) AS mentions FROM ${hardware_day_part_rows} GROUP BY ALL
