"""Small invented graphs and profiles with results worked out by hand."""

# A clean symmetric graph: triangles, a numeric tie (3 before 10), a
# friendless user (5), an isolated couple (20, 21), means of 1-3 digits.
CLEAN_GRAPH = [
    "0\t1,2,3",
    "1\t0,2,3,4",
    "2\t0,1,4,10",
    "3\t0,1",
    "4\t1,2",
    "5\t",
    "10\t2",
    "20\t21",
    "21\t20",
]

CLEAN_PROFILES = [
    "0,Ari,x,1 Oak St,Alton,TX,75001,x,x,1/15/1990",
    "1,Zan,x,2 Elm St,Brook,CA,90002,x,x,2/20/1985",
    "2,Cam,x,3 Ash St,Cove,MA,02103,x,x,12/31/2007",
    "3,Dev,x,4 Fir St,Dale,NY,10004,x,x,4/4/1916",
    "4,Eli,x,5 Yew St,Eden,WA,98005,x,x,5/5/1976",
    "5,Fen,x,6 Bay St,Ford,OR,97006,x,x,6/6/2000",
    "10,Gil,x,7 Box St,Glen,OH,43007,x,x,7/7/1996",
    "20,Hao,x,8 Fig St,Hope,UT,84008,x,x,8/8/1911",
    "21,Ira,x,9 Gum St,Iona,ID,83009,x,x,9/9/1996",
]

CLEAN_RECOMMENDATIONS = {0: [4, 10], 1: [10], 2: [3], 3: [2, 4], 4: [0, 3, 10], 10: [0, 1, 4]}
CLEAN_AGES = {0: 26, 1: 31, 2: 9, 3: 100, 4: 40, 5: 16, 10: 20, 20: 105, 21: 20}
CLEAN_MEANS = {0: 140 / 3, 1: 43.75, 2: 29.25, 3: 28.5, 4: 20.0, 10: 9.0, 20: 20.0, 21: 105.0}
CLEAN_INT_MEANS = {0: 46, 1: 43, 2: 29, 3: 28, 4: 20, 10: 9, 20: 20, 21: 105}

# A directed, dirty graph: a repeated friend, a self-loop, a trailing comma,
# a third field, a line with no tab and a list that is only a comma.
DIRTY_GRAPH = [
    "1\t2,3,3",
    "2\t3",
    "4\t4,2",
    "6\t2,3,",
    "7\t2\t3",
    "8",
    "9\t,",
]
