-- Listed objects with missing details shown as 'unknown'.
SELECT listing_id, pos, name, coalesce(size, 'unknown') AS size, coalesce(contentType, 'unknown') AS contentType,
       coalesce(updated, 'unknown') AS updated, coalesce(generation, 'unknown') AS generation
FROM bucket_objects
