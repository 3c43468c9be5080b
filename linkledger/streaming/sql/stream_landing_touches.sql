SELECT * FROM landing_touches
