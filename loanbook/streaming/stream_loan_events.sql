-- The streamed event table ends equal to the batch ingest of the same rows.
__INCLUDE(ingest_loan_events)__
