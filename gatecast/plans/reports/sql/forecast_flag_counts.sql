-- uses: forecast_risk_flags
SELECT forecast_flag, count(*) AS games,
       CAST(row_number() OVER (ORDER BY count(*) DESC, forecast_flag) AS INTEGER) AS flag_rank
FROM forecast_risk_flags
GROUP BY forecast_flag
