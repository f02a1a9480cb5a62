-- uses: roster_handles
WITH spelled AS (
    SELECT platform, handle, length(handle) AS size,
        list_transform(
            range(length(handle)), lambda i: substr(handle, 1, i) || substr(handle, i + 2)) AS cuts
    FROM roster_handles
)
FROM (
    SELECT own.handle AS instagram_handle, other.platform, other.handle,
        CASE WHEN other.handle = own.handle THEN 'exact'
            WHEN contains(other.handle, own.handle) THEN 'partial'
            WHEN abs(own.size - other.size) > 1 THEN NULL
            WHEN list_contains(own.cuts, other.handle) OR list_contains(other.cuts, own.handle)
                OR list_bool_or(
                    list_transform(list_zip(own.cuts, other.cuts), lambda cut: cut[1] = cut[2]))
                THEN 'one_edit' END AS match_kind
    FROM spelled AS own, spelled AS other
    WHERE own.platform = 'instagram' AND own.size >= 5 AND other.platform != 'instagram'
)
WHERE match_kind IS NOT NULL
