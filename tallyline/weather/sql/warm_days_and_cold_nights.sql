SELECT station, year(obs_date)::INT AS obs_year,
       count_if(kind = 'high')::INT AS high_count, count_if(kind = 'high' AND extreme)::INT AS warm_days,
       count_if(kind = 'low')::INT AS low_count, count_if(kind = 'low' AND extreme)::INT AS cold_nights
FROM (
    SELECT *, strength > quantile_disc(strength, 0.9) OVER (PARTITION BY station, kind, month(obs_date)) AS extreme
    FROM signed_values
)
GROUP BY ALL
