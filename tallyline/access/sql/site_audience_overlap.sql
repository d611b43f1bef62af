WITH members AS (
    SELECT folder, user_name, count(*) OVER (PARTITION BY folder) AS users FROM visits GROUP BY folder, user_name
)
SELECT a.folder AS folder_a, b.folder AS folder_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS overlap
FROM members a JOIN members b ON a.user_name = b.user_name AND a.folder < b.folder
GROUP BY a.folder, b.folder, a.users, b.users
