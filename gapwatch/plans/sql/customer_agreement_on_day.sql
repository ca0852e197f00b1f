-- Per customer: agreements in force on 2024-03-01 and the lowest suffix among them.
SELECT customer_id, count(*) AS contracts_in_force, min(agreement_suffix) AS min_agreement_suffix
FROM customer_contracts
WHERE customer_id IS NOT NULL AND DATE '2024-03-01' BETWEEN start_date AND end_date
GROUP BY customer_id
