-- Every site's folder, and whether it may publish there.
WITH wanted AS (
    SELECT *, if(subdomain_install, '/' || host || home_path, home_path) AS path FROM effective_settings),
safe AS (
    SELECT *, if(host IS NULL OR contains(path, '//') OR list_has_any(string_split(path, '/'), ['.', '..']),
                 NULL, path) AS folder
    FROM wanted)
SELECT *, CASE WHEN folder IS NULL THEN 'bad_home'
               WHEN count(*) OVER (PARTITION BY folder) > 1 THEN 'shared_folder'
               ELSE 'published' END AS status
FROM safe
