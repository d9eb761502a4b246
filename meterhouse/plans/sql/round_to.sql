-- Totals are summed as whole thousandths, so that the mean is exact.
-- uses: delivered
SELECT service, file_month,
       sign(sum(units)) * ((abs(sum(units)) + 5 * count(units)) // (10 * count(units))) / 100
           AS avg_total
FROM (SELECT *, (total_amount::TEXT::DECIMAL(28, 3) * 1000)::HUGEINT AS units FROM delivered)
GROUP BY ALL
