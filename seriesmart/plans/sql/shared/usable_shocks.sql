-- The shocks that have a start and a magnitude.
SELECT series, start_idx::BIGINT AS start_idx, magnitude, if(NOT isnan(decay), decay, 0) AS decay
FROM scenario_shocks
WHERE start_idx IS NOT NULL AND NOT isnan(magnitude)
