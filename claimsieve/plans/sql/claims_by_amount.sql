SELECT id, patient_id, amount, row_number() OVER ranking AS place,
       sum(amount) OVER ranking AS running_amount
FROM claims
WINDOW ranking AS (ORDER BY amount DESC, id)
