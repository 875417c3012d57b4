WITH ${valid_scores},
percents AS (
    SELECT score_id, list_transform(probabilities, lambda value: round_even(value::DOUBLE * 10000, 0) / 100) AS p
    FROM valid_scores
)
SELECT score_id, p IS NOT NULL AS is_valid,
    p[1] AS p_10, p[2] AS p_1140, p[3] AS p_1160, p[4] AS p_1180, p[5] AS p_1280, p[6] AS p_1281,
    p[7] AS p_1300, p[8] AS p_1301, p[9] AS p_1302, p[10] AS p_1320, p[11] AS p_1560, p[12] AS p_1920,
    p[13] AS p_1940, p[14] AS p_2060, p[15] AS p_2220, p[16] AS p_2280, p[17] AS p_2403, p[18] AS p_2462,
    p[19] AS p_2522, p[20] AS p_2582, p[21] AS p_2583, p[22] AS p_2585, p[23] AS p_2705, p[24] AS p_2905,
    p[25] AS p_40, p[26] AS p_50, p[27] AS p_60
FROM model_scores LEFT JOIN percents USING (score_id)
