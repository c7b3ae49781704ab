"""Explicit schemas for the input tables. Timestamps are timezone-naive and represent UTC."""

SCHEMAS = {
    "board_configs": """
        config_id bigint, game string, height bigint, width bigint, run_length bigint, mine_count bigint
    """,
    "players": "player_id bigint, handle string, device string, joined_at timestamp_ntz, reviewed_bot boolean",
    "boards": "board_id bigint, config_id bigint, player_id bigint, opponent_id bigint, opened_at timestamp_ntz",
    "mine_draws": "board_id bigint, cell_offset bigint",
    "cell_events": """
        board_id bigint, seq bigint, player_id bigint, ts timestamp_ntz, received_at timestamp_ntz,
        button string, r bigint, c bigint
    """,
    "page_actions": """
        visit_id bigint, seq bigint, player_id bigint, ts timestamp_ntz, received_at timestamp_ntz,
        kind string, tab string, r bigint, c bigint, mine_offsets array<bigint>
    """,
    "offline_uploads": "upload_id bigint, visit_id bigint, player_id bigint, received_at timestamp_ntz, body string",
    "saved_boards": """
        save_id bigint, config_id bigint, player_id bigint, slot_name string, saved_at timestamp_ntz,
        received_at timestamp_ntz, matrix array<array<bigint>>, counters struct<steps: bigint, turn: bigint>
    """,
    "grid_claims": """
        grid_id bigint, seq bigint, r bigint, c bigint, label bigint, player_id bigint, received_at timestamp_ntz
    """,
    "grid_masks": "grid_id bigint, r bigint, c bigint, reason string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}
