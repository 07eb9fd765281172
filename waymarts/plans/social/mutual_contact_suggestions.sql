-- uses: shared_contacts, shared_channels, contact_edges
SELECT user_left, user_right, mutual_contacts, s.shared_channels IS NOT NULL AS shares_channel
FROM shared_contacts
ANTI JOIN contact_edges USING (user_left, user_right)
LEFT JOIN shared_channels s USING (user_left, user_right)
WHERE mutual_contacts >= 2
