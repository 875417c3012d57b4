WITH ${labelled},
${sound_images}
SELECT row_id, prdtypecode, height, width,
    list_transform(regexp_extract_all(array_to_string(colours, ''), '..'),
        lambda byte: ('0x' || byte)::SMALLINT) AS pixel_values
FROM labelled JOIN sound_images USING (file_name)
