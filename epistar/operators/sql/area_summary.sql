SELECT * FROM area_summary
