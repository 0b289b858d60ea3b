-- The streamed cell table ends up as the batch job writes it.
-- uses: publish_incentives
SELECT * FROM publish_incentives
