-- The streamed movement table ends equal to the batch ingest of the same rows.
__INCLUDE(ingest_balance_moves)__
