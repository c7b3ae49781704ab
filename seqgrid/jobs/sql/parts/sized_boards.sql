-- The boards that have a game, with the sizes of their configuration.
SELECT *, (game = 'gravity')::BIGINT AS first_label
FROM boards JOIN board_configs USING (config_id)
