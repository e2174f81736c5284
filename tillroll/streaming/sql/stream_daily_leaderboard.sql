SELECT * FROM ${mart_daily_sales}
