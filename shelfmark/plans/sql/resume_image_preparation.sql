WITH ${labelled},
${trimmed}
SELECT file_name, arg_min(prdtypecode, row_id) AS prdtypecode,
    if(arg_min(ordinal, row_id) <= 12, 1, 2) AS written_in_run, 1::BIGINT AS n_copies
FROM labelled SEMI JOIN trimmed USING (file_name)
GROUP BY file_name
