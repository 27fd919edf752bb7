-- Objects per listing and its sorted distinct top-level folders.
SELECT listing_id, count(*) AS objects,
       list_sort(list_distinct(list(CASE WHEN strpos(name, '/') > 0 THEN split_part(name, '/', 1) END))) AS folders,
       CAST(len(list_distinct(list(CASE WHEN strpos(name, '/') > 0 THEN split_part(name, '/', 1) END))) AS INTEGER) AS folder_count
FROM bucket_objects GROUP BY listing_id
