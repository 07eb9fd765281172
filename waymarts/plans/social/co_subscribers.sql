-- uses: shared_channels, contact_edges
SELECT s.*, contact.user_left IS NOT NULL AS in_contact
FROM shared_channels s LEFT JOIN contact_edges contact USING (user_left, user_right)
WHERE s.shared_channels >= 3
