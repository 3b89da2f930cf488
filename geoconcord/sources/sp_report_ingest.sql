-- The second vendor's report rows with their names and text values, repeats kept.
SELECT API, Regulatory_API, Lease_Name, Well_Num, Current_Operator, County_Name, State,
       Latitude, Longitude, Final_Status, Spud_Date, Total_Depth, Field_Name, Datum
FROM sp_report
