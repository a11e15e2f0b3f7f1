SELECT a.id, a.author AS src, b.author AS dst
FROM bylines a JOIN bylines b ON a.id = b.id AND a.author <> b.author
