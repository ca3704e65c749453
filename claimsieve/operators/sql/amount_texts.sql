-- Every amount of a claim or submission as report text, half a cent going to the even cent.
WITH amounts AS (
    SELECT amount FROM claims UNION SELECT amount FROM claim_submissions
), parts AS (
    SELECT amount, floor(abs(amount) * 100)::BIGINT AS whole, abs(amount) * 100 - whole AS rest
    FROM amounts
), rounded AS (
    SELECT amount, whole + (rest > 0.5 OR rest = 0.5 AND whole % 2 = 1)::INT AS cents FROM parts
)
SELECT amount,
       format('{}{:,}.{:02d}', if(amount < 0 AND cents > 0, '-', ''), cents // 100, cents % 100) AS amt
FROM rounded
