SELECT area_id, province_code, province_name, area_code, area_name FROM dim_area
