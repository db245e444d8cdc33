-- uses: accepted_entries
SELECT venue_name,
       coalesce(s.venue_id, (SELECT coalesce(max(venue_id), 0) FROM dim_venue)
                + row_number() OVER (PARTITION BY s.venue_id ORDER BY venue_name)) AS venue_id,
       coalesce(n.city, s.city) AS city, coalesce(n.state, s.state) AS state, indoor_flag,
       coalesce(n.latitude, s.latitude) AS latitude,
       coalesce(n.longitude, s.longitude) AS longitude,
       CASE WHEN s.venue_id IS NULL THEN 'inserted' WHEN n.used THEN 'updated' ELSE 'kept' END
           AS action
FROM dim_venue s
FULL JOIN (SELECT venue_name, true AS used,
                  any_value(city ORDER BY age) AS city,
                  any_value(state ORDER BY age) AS state,
                  any_value(latitude ORDER BY age) AS latitude,
                  any_value(longitude ORDER BY age) AS longitude
           FROM (SELECT *, row_number() OVER (ORDER BY fetched_at DESC, doc_id DESC, entry_no DESC)
               AS age
                 FROM accepted_entries)
           GROUP BY venue_name) n USING (venue_name)
