SELECT DATE '2024-07-01' AS run_date, false AS wait_for_quarter_end
