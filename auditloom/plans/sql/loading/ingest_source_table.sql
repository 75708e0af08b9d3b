SELECT
    o_orderkey::VARCHAR AS o_orderkey,
    o_custkey::VARCHAR AS o_custkey,
    o_orderstatus,
    replace(strftime(o_orderdate, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS o_orderdate,
    o_orderpriority,
    'table://shop.trade.orders' AS source_file
FROM orders
