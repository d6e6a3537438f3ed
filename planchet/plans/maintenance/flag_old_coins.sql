SELECT id, api_id, 1::TINYINT AS demonetized, tags FROM coins WHERE coins.demonetized = 0 AND max_year < 1900
