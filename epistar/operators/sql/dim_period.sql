SELECT period_id, year, quarter, semester FROM dim_period
