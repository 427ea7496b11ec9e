-- The stored table after the messages have been upserted.
SELECT *, timezone('UTC', transaction_date)::DATE AS day
FROM (SELECT * FROM latest
      UNION ALL BY NAME
      SELECT * FROM txn_history ANTI JOIN latest USING (transaction_id))
