-- with: matched_claims
SELECT * EXCLUDE (rx_place) FROM matched_claims
