SELECT *, if(coalesce(trim(rating_raw, ' '), '') = '', 'missing', 'not_a_number') AS reason
FROM ratings ANTI JOIN numbers USING (rating_raw)
