WITH centred AS (
    SELECT *, (SELECT quantile_disc(amount, 0.5) FROM claims) AS median_amount FROM claims
), measured AS (
    SELECT *, (SELECT quantile_disc(abs(amount - median_amount), 0.5) FROM centred) AS deviation
    FROM centred
)
SELECT id, patient_id, amount, median_amount, deviation
FROM measured
WHERE amount > median_amount + 5 * deviation
