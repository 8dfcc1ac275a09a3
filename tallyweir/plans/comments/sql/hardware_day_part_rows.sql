SELECT comment_id, time_ms, day_part, day_part_as_coded FROM ${mentions} WHERE topic = 'Hardware'
