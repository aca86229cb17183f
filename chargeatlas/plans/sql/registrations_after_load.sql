-- uses: delivered_registrations
SELECT * FROM ev_registrations ANTI JOIN delivered_registrations USING (year)
UNION ALL
SELECT * FROM delivered_registrations
