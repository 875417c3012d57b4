WITH missing AS (
    SELECT unnest(['#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']) AS spelling
)
SELECT row_id,
    if(designation NOT IN (FROM missing), designation, '') AS designation,
    if(description NOT IN (FROM missing), description, '') AS description,
    productid, imageid, prdtypecode
FROM product_features FULL JOIN product_targets USING (row_id)
