-- Once the feed is drained, the stream has appended the lines of all tickets.
FROM {{pick_ticket_lines}}
