-- uses: contact_arcs
WITH RECURSIVE lowest(user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM contact_arcs
    UNION ALL
    SELECT arc.other_id, min(changed.component_id)
    FROM lowest changed
    JOIN contact_arcs arc USING (user_id)
    JOIN recurring.lowest known ON known.user_id = arc.other_id
    WHERE changed.component_id < known.component_id
    GROUP BY arc.other_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest
