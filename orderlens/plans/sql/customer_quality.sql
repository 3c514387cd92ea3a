SELECT count(*) AS customer_rows, count_if(customer_id IS NULL) AS missing_customer_id, count_if(customer_unique_id IS NULL) AS missing_unique_id,
       count_if(customer_zip_code_prefix IS NULL) AS missing_zip, count_if(customer_city IS NULL) AS missing_city, count_if(customer_state IS NULL) AS missing_state,
       count(DISTINCT customer_unique_id) AS distinct_persons,
       (SELECT count(*) FROM (SELECT customer_unique_id FROM shoppers WHERE customer_unique_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) > 1)) AS persons_with_several_ids
FROM shoppers
