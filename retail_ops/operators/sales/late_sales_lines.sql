-- Per partition date: stored lines, lines stored after their sale date, largest lag in days.
SELECT partition_date, count(*) AS lines,
       count(*) FILTER (WHERE partition_date > sale_date) AS late_lines,
       CAST(coalesce(max(date_diff('day', sale_date, partition_date)) FILTER (WHERE partition_date > sale_date), 0) AS INTEGER) AS max_lag_days
FROM invoice_lines GROUP BY partition_date
