-- The trips that count as demand.
SELECT * FROM ${judged_trips} WHERE outcome = 'valid'
