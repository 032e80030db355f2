WITH RECURSIVE steps AS (
    SELECT document_no, max(replacement_no) FILTER (replacement_no <> document_no) AS successor
    FROM wrong_lines WHERE document_no IS NOT NULL GROUP BY document_no
),
walks AS (
    SELECT document_no, document_no AS reached, [document_no] AS visited, false AS loops FROM steps
    UNION ALL
    SELECT w.document_no, s.successor, list_append(w.visited, s.successor),
           list_contains(w.visited, s.successor)
    FROM walks w JOIN steps s ON s.document_no = w.reached
    WHERE s.successor IS NOT NULL AND NOT w.loops
)
SELECT document_no, if(loops, NULL, reached) AS final_no,
       if(loops, NULL, len(visited) - 1)::INTEGER AS hops, loops
FROM walks
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY document_no)
