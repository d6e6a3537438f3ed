WITH measured AS (
    SELECT api_id, trim(lower(composition), ' ') AS composition,
           4000 * weight::DOUBLE / (pi() * size::DOUBLE * size::DOUBLE * thickness::DOUBLE) AS density
    FROM coins
    WHERE composition IS NOT NULL AND weight IS NOT NULL AND size > 0 AND thickness > 0
)
SELECT api_id, composition, density, median_density
FROM measured
JOIN (
    SELECT composition, median(density) AS median_density FROM measured GROUP BY 1 HAVING count(*) >= 10
) USING (composition)
WHERE density > 3 * median_density OR density < median_density / 3
