SELECT * EXCLUDE (fire_seq) FROM ${store_top_three_restart}
