-- uses: all_games
WITH records AS (
    SELECT player_id, game, string_agg(
        if(if(game = 'minesweeper', outcome = 'win', winner = first_label), 'W', '-'), '' ORDER BY opened_at, board_id
    ) AS record
    FROM all_games WHERE outcome <> 'open' AND player_id IS NOT NULL
    GROUP BY ALL
)
SELECT player_id, game, len(record) AS n_decided, len(replace(record, '-', '')) AS n_won,
    len(list_max(string_split(record, '-'))) AS longest_streak, len(string_split(record, '-')[-1]) AS current_streak
FROM records
