-- Every pair of users with a contact in common.
-- uses: contact_arcs
SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS mutual_contacts
FROM contact_arcs a JOIN contact_arcs b USING (other_id)
WHERE a.user_id < b.user_id
GROUP BY ALL
