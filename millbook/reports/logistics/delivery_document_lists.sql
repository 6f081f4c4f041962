-- The distinct notes, orders, cost centres and dates on each delivery.
SELECT delivery_no,
       coalesce(array_to_string(list_sort(list_distinct(list(note_no))), ', '), '') AS notes,
       coalesce(array_to_string(list_sort(list_distinct(list(order_no))), ', '), '') AS orders,
       coalesce(array_to_string(list_sort(list_distinct(list(nullif(trim(cost_center), '')))), ', '), '')
           AS cost_centers,
       coalesce(array_to_string(
           [strftime(d, '%d/%m/%Y') FOR d IN list_sort(list_distinct(list(delivered_on)))], ', '), '') AS dates,
       coalesce(sum(volume_m3), 0)::DECIMAL(28, 4) AS volume_m3
FROM delivery_lines
WHERE delivery_no IS NOT NULL
GROUP BY 1
