-- First ten objects of each listing, details defaulted, first three in the sample.
SELECT listing_id, CAST(rank AS INTEGER) AS rank, pos, name,
       coalesce(size, 'unknown') AS size, coalesce(contentType, 'unknown') AS contentType,
       rank <= 3 AS in_sample
FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY pos) AS rank FROM bucket_objects)
WHERE rank <= 10
