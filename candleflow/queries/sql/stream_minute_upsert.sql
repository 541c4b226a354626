SELECT * FROM {{dedup_minutes}}
