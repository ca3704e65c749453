-- with: duplicate_rx_sessions
SELECT * FROM duplicate_rx_sessions
