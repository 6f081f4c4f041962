"""Declared schemas of the source extracts.

Sources with similar schemas share one table, with ``kind`` as the discriminator. Fact tables may contain duplicates,
which are exact copies including the ID. Master tables are unique by ID, and ``master_codes`` by code and kind. All
other columns are nullable, and referential integrity is not guaranteed.
"""

# Row ID columns of the fact tables that runs filter by timestamp.
ROW_IDS = {
    "document_lines": "doc_line_id",
    "process_steps": "step_id",
    "request_lines": "line_id",
}

SCHEMAS = {
    # One row per signed inventory or financial posting.
    "ledger_entries": """
        entry_id bigint, division int, posted_on date, account string, trans_type string, sub_type string,
        item_code string, warehouse string, quantity decimal(18,4), amount decimal(18,4), cost_center string,
        cost_unit string, party_id bigint, budget_version string, reminder_count int, voucher_no bigint,
        order_no bigint, invoice_no bigint, transfer_no bigint, description string, loaded_at timestamp_ntz
    """,
    # One row per order, delivery note, invoice or marketplace order line, with denormalized header fields.
    "document_lines": """
        doc_line_id bigint, kind string, order_no bigint, note_no bigint, order_type string, party_id bigint,
        cost_center string, warehouse string, item_code string, quantity decimal(18,4), delivered decimal(18,4),
        unit_price decimal(18,4), is_closed boolean, due_on date, marketplace string, tracking_no string,
        approved_at timestamp_ntz, created_at timestamp_ntz, loaded_at timestamp_ntz
    """,
    # One row per full or partial delivery note loaded on a vehicle.
    "delivery_lines": """
        delivery_line_id bigint, trip_no bigint, delivery_no bigint, delivered_on date, direction string,
        delivery_type string, charge_type string, order_type string, order_no bigint, note_no bigint,
        carrier_id bigint, party_id bigint, cost_center string, province string, region string, is_urban boolean,
        address string, distance_km decimal(18,4), tonnage decimal(18,4), vehicle_m3 decimal(18,4),
        volume_m3 decimal(18,4), goods_value decimal(18,4), allocated_cost decimal(18,4), loaded_at timestamp_ntz
    """,
    # One row per monthly actual or plan: sales, forecasts, sell-out, listings, targets, storage cost, scores, quotas.
    "monthly_figures": """
        figure_id bigint, kind string, month_date date, item_code string, party_id bigint, cost_center string,
        user_name string, industry string, region string, site string, quantity decimal(18,4), amount decimal(18,4),
        rate decimal(18,4), display_stock decimal(18,4), supervisor string, area_lead string, region_lead string,
        director string, is_active boolean, loaded_at timestamp_ntz
    """,
    # One row per snapshot of an item in a warehouse, with quantities by age in months.
    "stock_ages": """
        item_code string, warehouse string, snapshot_on date, quantity decimal(18,4),
        age_0 decimal(18,4), age_1 decimal(18,4), age_2 decimal(18,4), age_3 decimal(18,4), age_4 decimal(18,4),
        age_5 decimal(18,4), age_6 decimal(18,4), age_7 decimal(18,4), age_8 decimal(18,4), age_9 decimal(18,4),
        age_10 decimal(18,4), age_11 decimal(18,4), age_12 decimal(18,4), age_max decimal(18,4),
        loaded_at timestamp_ntz
    """,
    # One row per repair, test, development, inspection or warranty request line, with denormalized header fields.
    "request_lines": """
        line_id bigint, request_id bigint, kind string, sub_type string, status string, is_active boolean,
        user_name string, cost_center string, item_code string, party_id bigint, machine string, chain string,
        quantity decimal(18,4), outcome string, fault_group string, is_covered boolean, vendor_text string,
        remark string, due_on date, created_at timestamp_ntz, approved_at timestamp_ntz, modified_at timestamp_ntz,
        line_modified_at timestamp_ntz, loaded_at timestamp_ntz
    """,
    # One row per logged action: an approval, warranty finding, warehouse step, machine handover or deadline change.
    "process_steps": """
        step_id bigint, kind string, request_id bigint, line_id bigint, order_no bigint, task_id string,
        machine string, step_level int, action_key string, user_name string, cost_center string, fault_group string,
        outcome string, item_code string, quantity decimal(18,4), tracking_no string, due_on date,
        acted_at timestamp_ntz, loaded_at timestamp_ntz
    """,
    # One row per task in a parent-child hierarchy with multiple roots. IDs are case-insensitively unique GUIDs.
    "work_tasks": """
        task_id string, parent_id string, line_id bigint, task_name string, task_type string, status string,
        is_active boolean, performer string, manager string, beneficiaries string, work_hours decimal(18,4),
        rating int, start_on date, end_on date, completed_on date, created_at timestamp_ntz,
        modified_at timestamp_ntz
    """,
    # One row per item.
    "item_master": """
        item_code string, item_name string, item_type string, item_status string, item_group int, industry string,
        class1 string, class3 string, class4 string, class5 string, class6 string, class7 string, class8 string,
        class9 string, unit_volume string, is_off boolean, is_discount boolean, make_days int, road_days int,
        delivery_days int, pack_factor decimal(18,4), standard_cost decimal(18,4), stock_account string,
        modified_at timestamp_ntz, loaded_at timestamp_ntz
    """,
    # One row per customer, store, supplier or carrier.
    "parties": """
        party_id bigint, kind string, party_name string, chain string, store_size string, province string,
        price_group string, promoter string, cost_center string
    """,
    # One row per version of a price, cost, safety factor, bundle, tariff, capacity or quota.
    "dated_terms": """
        term_id bigint, kind string, item_code string, party_id bigint, price_list string, price_group string,
        min_quantity decimal(18,4), component string, province string, volume_from decimal(18,4),
        volume_to decimal(18,4), tonnage decimal(18,4), warehouse string, area_m2 decimal(18,4), class1 string,
        class3 string, rate decimal(18,4), valid_from date, valid_to date, is_active boolean,
        created_at timestamp_ntz
    """,
    # One row per inspected return, or per customer listing as a dealer for an industry.
    "warranty_records": """
        record_id bigint, kind string, item_code string, cost_center string, division int, fault_group string,
        quantity decimal(18,4), received_on date, party_id bigint, industry string, loaded_at timestamp_ntz
    """,
    # Additional percentages for each safety factor or quota.
    "term_levels": "term_id bigint, service_level decimal(18,4), improve_pct decimal(18,4), max_pct decimal(18,4)",
    # Additional header fields for each purchase order.
    "purchase_headers": "order_no bigint, buyer string, currency string",
    # Minimum order quantity and lot size for each item.
    "item_ordering": "item_code string, min_order decimal(18,4), order_size decimal(18,4)",
    # One row per reference code: classes, groups, industries, cost centres, warehouses, users, machines, gates.
    "master_codes": """
        code string, kind string, name string, division int, region string, channel string, grade string,
        purpose string, old_code string, class_group string, cost_center string, user_name string, port_code string,
        group_min int, group_max int, area_m2 decimal(18,4), capacity_m3 decimal(18,4), is_managed boolean,
        is_active boolean, modified_at timestamp_ntz
    """,
}
