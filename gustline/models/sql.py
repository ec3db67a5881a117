"""DuckDB reference SQL for testing the only model with a closed-form solution per group."""

from gustline.operators import sql as shared

WIND_FORECAST_CORRECTION = f"""
WITH winds AS (
    SELECT *, hour_utc < TIMESTAMPTZ '2025-10-30 00:00:00+00' AS training
    FROM ({shared.pair_early_and_final(shared.AIRPORT_HOUR_ROWS, "wind_speed")})
    WHERE early BETWEEN 0 AND 60 AND final BETWEEN 0 AND 60),
fits AS (
    SELECT airport_code, regr_slope(final, early) AS m, regr_intercept(final, early) AS c
    FROM winds WHERE training GROUP BY ALL HAVING count(*) >= 10 AND min(early) < max(early))
SELECT airport_code, count(*) FILTER (training) AS train_count,
       count(*) FILTER (NOT training) AS test_count, slope, intercept,
       avg(abs(early - final)) FILTER (NOT training) AS raw_error,
       avg(abs(greatest(intercept + slope * early, 0) - final)) FILTER (NOT training)
           AS corrected_error
FROM (SELECT *, coalesce(m, 1) AS slope, coalesce(c, 0) AS intercept
      FROM winds LEFT JOIN fits USING (airport_code))
GROUP BY ALL"""
