SELECT * FROM {{hourly_bars}}
