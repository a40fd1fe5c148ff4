-- uses: message_events
SELECT * FROM message_events WHERE date BETWEEN DATE '2022-05-01' AND DATE '2022-06-02'
