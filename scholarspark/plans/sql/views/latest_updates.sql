SELECT * FROM catalog_updates
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
