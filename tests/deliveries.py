"""Two CSV deliveries small enough to verify by hand, with synthetic data quality issues."""

DIRTY_CSV = """\
Order ID,Order Date,Ship Date,Customer ID,Region,State,Category,Sub Category,Product ID,\
Sales,Quantity,Discount,Profit,Note
O1,2021-01-01,2021-01-03,C2,West,Utah,Furniture,Chairs,P1,100.00,2,0.1,10.00,plain
O1,2021-01-01,2021-01-03,C2,West,Utah,Furniture,Tables,P2,300.00,1,0.2,-30.00,same order
O1,2021-01-01,2021-01-09,C9,West,Utah,Furniture,Chairs,P1,999.00,9,0.5,99.00,duplicate key
O1,2021-01-01,2021-01-03,C2,West,Utah,Technology,Phones,P3,32.00,2.9,,1.00,"a ""tie"", no discount"
O2,2021-02-30,2021-03-02,C1,East,Ohio,Technology,Phones,P3,50.00,1,0,5.00,bad date
O2,2021-03-01,2021-03-02,C1,East,Ohio,Technology,Phones,P3,abc,1,0,5.00,bad sales
O2,2021-03-01,2021-03-02,C1,East,Ohio,Technology,Phones,P3,0,1,x,-5.00,zero sales and bad discount
O3,2021-12-31,2022-01-02,,East,Maine,Technology,Copiers,P1,200.00,4,0.3,50.00,new category
O4,2021-12-31,2022-01-02,C1,East,Ohio,Furniture,Tables,P2,NaN,1,0,1.00,NaN sales
"""

NEXT_DAY_CSV = """\
order_id,order_date,ship_date,customer_id,region,state,category,sub_category,product_id,\
sales,quantity,discount,profit
O5,2022-02-01,2022-02-02,C3,West,Utah,Technology,Phones,P1,10,1,0,1
O5,2022-02-01,2022-02-02,C3,West,,Technology,Phones,P4,20,1,0,2
"""
