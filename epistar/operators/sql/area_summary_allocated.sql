SELECT * FROM area_summary_alloc
