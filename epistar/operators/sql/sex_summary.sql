SELECT * FROM sex_summary
