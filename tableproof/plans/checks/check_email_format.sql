SELECT customer_id, email,
       CASE WHEN coalesce(email, '') = '' THEN 'missing'
            WHEN length(email) > 254 THEN 'too_long'
            WHEN email NOT SIMILAR TO '[A-Za-z0-9@._+-]*' THEN 'bad_character'
            WHEN email NOT SIMILAR TO '[^@]*@[^@]*' THEN 'at_count'
            WHEN split_part(email, '@', 1) NOT SIMILAR TO '[^.]+(\.[^.]+)*' THEN 'bad_local'
            WHEN split_part(email, '@', 2) NOT SIMILAR TO '[^.]+(\.[^.]+)+' THEN 'bad_domain'
       END AS reason
FROM retail_customers
WHERE reason IS NOT NULL
