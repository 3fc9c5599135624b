-- Day calendar over the stored calendar's span, labels derived from the date.
WITH span AS (SELECT min(date) AS lo, max(date) AS hi FROM date_parts),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT date,
       strftime(date - CAST(isodow(date) - 1 AS INTEGER), '%Y-%m-%d') || ' - ' || strftime(date - CAST(isodow(date) - 1 AS INTEGER) + 6, '%Y-%m-%d') AS week_from_to,
       CAST(isoyear(date) AS VARCHAR) || lpad(CAST(week(date) AS VARCHAR), 2, '0') AS yearweek,
       strftime(date, '%Y%m') AS yearmonth,
       CAST(year(date) AS VARCHAR) || 'Q' || CAST(quarter(date) AS VARCHAR) AS yearquarter,
       strftime(date, '%b %Y') AS month_year,
       strftime(date, '%Y') AS year,
       CAST(day(last_day(date)) AS INTEGER) AS days_in_month
FROM days
