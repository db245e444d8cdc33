-- uses: build_features
SELECT *,
       CASE WHEN row_number() OVER by_time <= floor(count(*) OVER () * 0.70::DOUBLE) THEN 'train'
            WHEN row_number() OVER by_time <= floor(count(*) OVER () * 0.85::DOUBLE) THEN 'valid'
            ELSE 'test' END AS split_name
FROM build_features
WINDOW by_time AS (ORDER BY game_date, game_id)
