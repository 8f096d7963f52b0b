WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM customers WHERE contact != ''
    UNION ALL
    SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM customers WHERE length(contact) >= 7
), lowest(customer_id, person_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM customers
    UNION ALL
    SELECT customer_id, min(offer)
    FROM (SELECT kind, contact, min(person_id) AS offer FROM lowest JOIN contacts USING (customer_id) GROUP BY ALL)
        JOIN contacts USING (kind, contact)
        JOIN recurring.lowest known USING (customer_id)
    WHERE offer < known.person_id
    GROUP BY customer_id
)
SELECT customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS accounts FROM lowest
